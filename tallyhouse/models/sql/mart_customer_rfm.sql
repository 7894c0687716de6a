-- uses: customer_rfm_base
select *,
    ntile(5) over (order by recency desc, customer_id)::int as r_score,
    ntile(5) over (order by frequency, customer_id)::int as f_score,
    ntile(5) over (order by monetary, customer_id)::int as m_score,
    case
        when r_score >= 4 and greatest(f_score, m_score) >= 4 then 'Champions'
        when r_score >= 4 then 'Recent/New'
        when r_score <= 2 and greatest(f_score, m_score) >= 4 then 'At Risk'
        else 'Others'
    end as rfm_segment
from customer_rfm_base
