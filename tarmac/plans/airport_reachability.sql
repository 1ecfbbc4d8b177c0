-- Fewest legs from the busiest origin airport to every airport reachable over flown routes.
with recursive edges as (
  select distinct origin, dest from ontime
  where origin is not null and dest is not null and coalesce(cast(nullif(regexp_extract(cancelled, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') as double) = 1, false) = false
), start as (
  select origin as s from ontime where origin is not null group by origin order by count(*) desc, origin limit 1
), bfs(airport, legs) as (
  select s, 0 from start where exists (select 1 from edges where edges.origin = start.s or edges.dest = start.s)
  union
  select e.dest, b.legs + 1 from bfs b join edges e on e.origin = b.airport where b.legs < 40
)
select airport, cast(min(legs) as integer) as legs from bfs group by airport
