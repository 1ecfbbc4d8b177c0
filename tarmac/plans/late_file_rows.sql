-- Per flight file: rows, rows landing more than 30 days after the flight, and the largest lag.
with r as (
  select source_file,
         cast(cast(file_modified_at at time zone 'UTC' as date) - (case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end) as integer) as lag
  from ontime
)
select source_file, count(*) as rows, count(case when lag > 30 then 1 end) as late_rows,
       cast(max(lag) as integer) as max_lag_days
from r group by source_file
