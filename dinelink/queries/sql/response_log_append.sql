FROM $logs UNION ALL FROM $stream_reply_ingest
