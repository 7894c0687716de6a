-- uses: parsed_export_lines
select * from parsed_export_lines where status <> 'skipped'
