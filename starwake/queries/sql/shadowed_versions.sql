-- with: stored_rows
SELECT table_name, row_key, first(insert_seq) OVER newest AS newest_seq, insert_seq AS last_seq,
       first(updated_at) OVER newest AS newest_updated_at, updated_at AS last_updated_at,
       is_deleted = 0 AND first(is_deleted) OVER newest <> 0 AS hides_live_row
FROM stored_rows
WINDOW newest AS (PARTITION BY table_name, row_key ORDER BY updated_at DESC, insert_seq DESC)
QUALIFY insert_seq = max(insert_seq) OVER (PARTITION BY table_name, row_key) AND newest_seq <> last_seq
