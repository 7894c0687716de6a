-- uses: revenue_at_every_grain
select * exclude (invoice_date, country) from revenue_at_every_grain where invoice_month is not null
