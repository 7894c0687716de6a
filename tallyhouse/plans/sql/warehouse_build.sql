-- uses: outcomes_per_lookup
select model, status, row_count, amount_total
from outcomes_per_lookup
where lookup = 'stock_code_type'
