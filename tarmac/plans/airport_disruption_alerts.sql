-- Days on which an airport's departures were disrupted far more often than in the 28 days before.
with f as (
  select origin as airport, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as flight_date,
         coalesce(cast(nullif(regexp_extract(cancelled, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) = 1, false)
         or coalesce(cast(nullif(regexp_extract(diverted, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) = 1, false)
         or coalesce(cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) >= 15, false) as bad
  from ontime
), daily as (
  select airport, flight_date, count(*) as n, count(*) filter (where bad) as d
  from f where airport is not null and flight_date is not null group by 1, 2
), placed as (
  select x.airport, x.flight_date, x.n, x.d, sum(y.n) as m, sum(y.d) as e
  from daily x join daily y on x.airport = y.airport and x.flight_date - y.flight_date between 1 and 28
  group by 1, 2, 3, 4
)
select airport, flight_date, n as flights, d as disrupted, d / n as share, cast(e as double) / cast(m as double) as usual_share
from placed
where d * m > n * e and (n + m) * (d * m - n * e) * (d * m - n * e) > 9 * n * m * (d + e) * (n + m - d - e)
