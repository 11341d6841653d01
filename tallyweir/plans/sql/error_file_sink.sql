-- uses: written_lines
SELECT bucket, line FROM written_lines WHERE route = 'errors'
