-- uses: accepted_sheet_lines
select * exclude (sheet_name), timestamp '2011-12-10 06:00:00' as _loaded_at
from accepted_sheet_lines
