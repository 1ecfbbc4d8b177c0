-- Least-squares fit of ln(departures plus arrivals) against ln(popularity rank) over airports,
-- busiest first, airports with equal counts sharing the mean of their ranks.
with ends as (
  select origin as airport from ontime
  union all
  select dest as airport from ontime
), c as (
  select airport, count(*) as flights from ends where airport is not null group by airport
), r as (
  select flights, rank() over (order by flights desc) + (count(*) over (partition by flights) - 1) / 2.0 as mean_rank
  from c
)
select count(*) as airports,
       -regr_slope(ln(flights), ln(mean_rank)) as exponent,
       regr_intercept(ln(flights), ln(mean_rank)) as intercept,
       regr_r2(ln(flights), ln(mean_rank)) as r_squared
from r
