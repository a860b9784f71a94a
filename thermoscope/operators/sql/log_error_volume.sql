-- uses: records
SELECT service, make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 5) * 60000000) AS window_end,
       count(*) AS errors, count(*) / 300.0 AS errors_per_second, count(*) / 300.0 > 10 AS alert
FROM (SELECT service, unnest(range(epoch_us(ts) // 60000000 - 4, epoch_us(ts) // 60000000 + 1)) AS s
      FROM records WHERE contains(raw, 'ERROR'))
GROUP BY service, s
