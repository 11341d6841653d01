-- uses: topic_texts, decoded(topic_texts)
SELECT * FROM decoded_topic_texts
