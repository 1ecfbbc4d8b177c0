-- Departures and arrivals per airport and valid flight date.
with f as (
  select origin, dest,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date
  from ontime
), e as (
  select origin as airport, flight_date, 1 as dep, 0 as arr from f where flight_date is not null
  union all
  select dest, flight_date, 0, 1 from f where flight_date is not null
)
select airport, flight_date, cast(sum(dep) as bigint) as departures, cast(sum(arr) as bigint) as arrivals
from e
where airport is not null
group by airport, flight_date
