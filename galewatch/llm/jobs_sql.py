"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_CLUSTERS_SQL = r"""
with recursive split as (
    select row_number() over () as row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), numbered as materialized (from split),
words as (
    select row_no, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from numbered
),
shingles as (
    select distinct row_no, string_agg(word, ' ') over ahead as shingle
    from words
    window ahead as (partition by row_no order by place rows between current row and 4 following)
    qualify place = 0 or place + 5 <= n_words
),
sized as (
    select row_no, doc_id, count(shingle) as n_shingles from numbered left join shingles using (row_no) group by all
),
shared as (
    select a.row_no as a, b.row_no as b, count(*) as n_shared
    from shingles a join shingles b on a.shingle = b.shingle and a.row_no <> b.row_no
    group by all
),
links as materialized (
    select a, b
    from shared join sized one on one.row_no = a join sized other on other.row_no = b
    where 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
),
reached(row_no, reached_id) as (
    select row_no, doc_id from sized union select b, reached_id from reached join links on a = row_no
)
select doc_id, n_shingles, (select min(reached_id) from reached where reached.row_no = sized.row_no) as component_id
from sized
"""
