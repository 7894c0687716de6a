-- uses: outcomes_per_lookup
select if(lookup = 'stock_code_draft', 1, 2) as attempt, model,
    if(attempt = 2 and needs_no_lookup, 'kept', status) as status, row_count
from outcomes_per_lookup
