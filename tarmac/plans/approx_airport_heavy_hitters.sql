-- Airports holding at least five percent of all non-null endpoints.
with e as (select origin as airport from ontime where origin is not null
           union all select dest from ontime where dest is not null),
c as (select airport, count(*) as flights from e group by airport)
select airport, flights from c
where flights >= 0.05 * (select sum(flights) from c)
