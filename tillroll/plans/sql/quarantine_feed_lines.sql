-- Counted feed lines that cannot be loaded, with the first failing reason.
SELECT batch_id, received_at, line_no, reject_reason AS reason FROM feed_lines WHERE reject_reason IS NOT NULL
