-- Flight records per directed route, nulls as their own codes.
select origin, dest, count(*) as flights
from ontime
group by origin, dest
