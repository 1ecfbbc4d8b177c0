-- Airports grouped by connection in either direction; group_id is the smallest code of the group.
with recursive pairs as (
  select distinct origin as a, dest as b from ontime where origin is not null and dest is not null
), e as (
  select a, b from pairs union select b, a from pairs
), cc(airport, g) as (
  select distinct a, a from e
  union
  select e.b, cc.g from cc join e on e.a = cc.airport
)
select airport, min(g) as group_id from cc group by airport
