-- Where the consumer stopped in each partition.
SELECT msg_partition, arg_max(next_offset, commit_id) AS start_offset FROM offset_commits GROUP BY ALL
