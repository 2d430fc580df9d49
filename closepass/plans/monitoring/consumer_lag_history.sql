WITH commits AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY partition_id ORDER BY committed_at, commit_id) AS previous_offset
    FROM offset_commits
)
SELECT commit_id, partition_id,
       max(msg_offset) FILTER (msg_offset < next_offset) AS last_read_offset,
       date_diff('microsecond', arg_max(sent_at, msg_offset) FILTER (msg_offset < next_offset), committed_at) / 1e6
           AS lag_seconds,
       count(*) FILTER (msg_offset >= next_offset) AS remaining,
       count(*) FILTER (msg_offset >= next_offset AND msg_offset < previous_offset) AS rewound
FROM commits
LEFT JOIN (SELECT DISTINCT partition_id, msg_offset, sent_at FROM topic_messages) USING (partition_id)
GROUP BY commit_id, partition_id, committed_at
