-- uses: revenue_at_every_grain
select * exclude (invoice_month, country) from revenue_at_every_grain where invoice_date is not null
