-- Passenger-minutes that late arrivals cost, per carrier and month.
with seg as (
  select carrier, origin, dest, cast(nullif(regexp_extract(year, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) * 100 + cast(nullif(regexp_extract(month, '^\s*([+-]?[0-9]+)\s*$', 1), '') as integer) as month,
         cast(nullif(regexp_extract(passengers, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as p
  from segment_traffic
), carried as (
  select carrier, origin, dest, month, sum(p) as p from seg where p is not null group by 1, 2, 3, 4
), f as (
  select carrier, origin, dest, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as d,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as delay
  from ontime
), late as (
  select carrier, origin, dest, cast(year(d) * 100 + month(d) as integer) as month,
         count(*) as n, sum(greatest(delay, 0)) as minutes
  from f where d is not null and delay is not null group by 1, 2, 3, 4
)
select carrier, month, sum(p) as passengers, sum(p * minutes / n) as passenger_minutes,
       case when sum(p) <> 0 then sum(p * minutes / n) / sum(p) end as minutes_per_passenger
from carried join late using (carrier, origin, dest, month)
group by carrier, month
