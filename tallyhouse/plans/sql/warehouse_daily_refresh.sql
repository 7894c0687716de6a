-- uses: revenue_after_loads
select period as invoice_date, * exclude (load, period) from revenue_after_loads where load = 'days'
