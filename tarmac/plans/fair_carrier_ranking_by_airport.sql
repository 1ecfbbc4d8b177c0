-- Each airport's carriers by share of departures not early, drawn towards the overall share.
with flights as (
  select origin, dest, carrier, tail_num, crs_dep_time, cancelled,
         case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try_cast(flight_date as date) end as flight_date,
         dep_time,
         cast(nullif(regexp_extract(dep_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as dep_delay,
         cast(nullif(regexp_extract(arr_delay, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as arr_delay
  from ontime
)
, g as (
  select origin, carrier, count(*) as n, sum(case when dep_delay >= 0 then 1 else 0 end) as x
  from flights where dep_delay is not null and origin is not null
  group by origin, carrier
), whole as (
  select count(*) as g, sum(n) as n, sum(x) / sum(n) as p, sum(n * n) / sum(n) as nn from g
), moments as (
  select p, g, n, nn, (select sum(g.n * (g.x / g.n - w.p) ** 2) from g) / nullif(p * (1 - p), 0) as q from whole w
), strength as (
  select p, least(greatest(coalesce((q - (g - 1)) / nullif(n - nn - (g - 1), 0), 0), 0), 1) as r from moments
), scored as (
  select origin as airport, carrier, n as flights, x / n as share, (r * x + (1 - r) * p) / (r * n + 1 - r) as score
  from g, strength
)
select airport, carrier, flights, share, score,
       cast(1 + (select count(*) from scored o where o.airport = s.airport and o.score > s.score + 1e-9) as integer) as rank
from scored s
