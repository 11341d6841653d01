SELECT partition_no, count(*) FILTER (expired) AS deleted, count(*) FILTER (NOT expired) AS kept,
    coalesce(sum(octet_length(payload)) FILTER (expired), 0)::BIGINT AS deleted_bytes,
    min(offset_no) FILTER (NOT expired) AS first_kept_offset
FROM (SELECT *, arrived_ts < max(arrived_ts) OVER () - INTERVAL 168 HOUR AS expired FROM topic_messages)
GROUP BY partition_no
