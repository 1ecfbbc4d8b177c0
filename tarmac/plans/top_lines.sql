-- The ten most frequent whole lines, ties by value.
select value, count(*) as n from feed_lines group by value order by n desc, value asc limit 10
