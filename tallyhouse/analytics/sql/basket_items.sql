-- uses: purchases
select *, count(*) over (partition by stock_code) as baskets
from (select distinct invoice_id, stock_code from purchases)
