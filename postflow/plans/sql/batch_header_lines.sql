WITH ends AS (
  SELECT DISTINCT make_timestamp((epoch_us(arrived_at) // 2000000 + 1) * 2000000) AS batch_time FROM relay_lines)
SELECT batch_time, '----------- ' || strftime(batch_time, '%Y-%m-%d %H:%M:%S') || ' -----------' AS header FROM ends
