-- Each whole hour between the earliest and the latest value of the column t.
SELECT to_timestamp(3600 * unnest(generate_series(
    ceil(epoch_us(min(t)) / 3.6e9)::BIGINT, floor(epoch_us(max(t)) / 3.6e9)::BIGINT
))) AS at_time
FROM $table
