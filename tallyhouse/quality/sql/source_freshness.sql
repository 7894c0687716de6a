select as_of, (select max(_loaded_at) from raw_invoice) as last_loaded_at,
    (epoch_us(as_of) - (select epoch_us(max(_loaded_at)) from raw_invoice)) // 1000000
        as age_seconds,
    if(
        as_of < (select max(_loaded_at) from raw_invoice) + interval 129601 seconds, 'pass', 'warn'
    ) as status
from generate_series(
    timestamp '2011-12-10 13:00:00', timestamp '2011-12-10 15:00:00', interval 1 hour
) checks(as_of)
