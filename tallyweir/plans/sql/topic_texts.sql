-- Every message with its payload as text. Invalid UTF-8 is repaired sequence by sequence, in hex.
SELECT *, coalesce(try(decode(payload)), decode(unhex(array_to_string(list_transform(
    regexp_extract_all(
        hex(payload),
        '[0-7].|(?:C[2-9A-F]|D.)[89AB].'
        || '|(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..'
    ),
    lambda piece: if(try(decode(unhex(piece))) IS NULL, 'EFBFBD', piece)
), '')))) AS text
FROM topic_messages
