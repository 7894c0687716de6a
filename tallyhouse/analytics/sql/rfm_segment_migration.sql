-- uses: classified_lines
with snapshots as (
    select quarter_start, customer_id, max(invoice_date) as last_day,
        count(distinct invoice_id) filter (transaction_type <> 'return') as frequency,
        sum(if(is_merchandise, line_amount, 0)) as spend
    from (
        select distinct date_trunc('quarter', invoice_date)::date as quarter_start
        from classified_lines
    )
    join classified_lines on invoice_date < quarter_start + interval 3 months
    where customer_id <> -1
    group by all
), scored as (
    select *, ntile(5) over (q order by last_day, customer_id) as r,
        ntile(5) over (q order by frequency, customer_id) >= 4
            or ntile(5) over (q order by spend, customer_id) >= 4 as is_valuable,
        case
            when r >= 4 then if(is_valuable, 'Champions', 'Recent/New')
            else if(is_valuable and r <= 2, 'At Risk', 'Others')
        end as to_segment
    from snapshots
    window q as (partition by quarter_start)
)
select quarter_start, from_segment, to_segment, count(*) as customer_count,
    sum(spend)::decimal(28, 2) as monetary
from (
    select *, lag(to_segment, 1, 'Absent') over (partition by customer_id order by quarter_start)
        as from_segment
    from scored
)
group by all
