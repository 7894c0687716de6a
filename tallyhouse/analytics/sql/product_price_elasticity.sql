-- uses: purchases
with fitted as (
    select stock_code, count(*) as observations, covar_pop(y, x) / var_pop(x) as slope,
        avg(y) - slope * avg(x) as height, corr(y, x) ^ 2 as fit
    from (select *, ln(quantity) as y, ln(unit_price::double) as x from purchases)
    where customer_id <> -1
    group by stock_code
    having count(*) >= 10 and count(distinct unit_price) > 1 and count(distinct quantity) > 1
)
select stock_code, observations, if(abs(slope) < 1e-9, 0, slope) as elasticity,
    if(abs(height) < 1e-9, 0, height) as intercept, if(fit < 1e-9, 0, fit) as r_squared
from fitted
