-- uses: windowed_events
SELECT partition_no, offset_no, arrived_ts, user_name, counter FROM windowed_events
