-- Per airport and month: departures with taxi-out time and its mean, arrivals with taxi-in time and its mean.
with f as (
  select origin, dest, case when regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(flight_date as date) end as d, cast(nullif(regexp_extract(taxi_out, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as t_out, cast(nullif(regexp_extract(taxi_in, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) as t_in from ontime
), e as (
  select origin as airport, cast(year(d) * 100 + month(d) as integer) as month, t_out, cast(null as double) as t_in
  from f where d is not null and origin is not null and t_out is not null
  union all
  select dest, cast(year(d) * 100 + month(d) as integer), cast(null as double), t_in
  from f where d is not null and dest is not null and t_in is not null
)
select airport, month, count(t_out) as departures, avg(t_out) as mean_taxi_out,
       count(t_in) as arrivals, avg(t_in) as mean_taxi_in
from e group by airport, month
