-- Departures plus arrivals per airport; the ten highest codes, null last.
select airport, count(*) as flights
from (select origin as airport from ontime union all select dest from ontime)
group by airport
order by airport desc nulls last
limit 10
