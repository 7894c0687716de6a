-- uses: covering_calendar
select * from covering_calendar where year between 2009 and 2012
