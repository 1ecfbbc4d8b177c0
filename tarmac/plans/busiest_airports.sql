-- Departures plus arrivals per airport; the ten busiest, ties by code.
select airport, count(*) as flights
from (select origin as airport from ontime union all select dest from ontime)
group by airport
order by flights desc, airport asc nulls last
limit 10
