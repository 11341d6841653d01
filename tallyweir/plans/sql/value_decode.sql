-- uses: topic_texts
SELECT partition_no, offset_no, text FROM topic_texts
