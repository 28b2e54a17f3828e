SELECT partition_no, lag(offset_no) OVER in_order + 1 AS first_missing, offset_no - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing, lag(received_at) OVER in_order AS received_before,
       received_at AS received_after
FROM topic_messages
WINDOW in_order AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY n_missing > 0
