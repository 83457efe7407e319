"""DuckDB equivalents of the corpus queries expressible in SQL, run against views named after the input tables."""

_FOLDED = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = (
    rf"regexp_extract_all({_FOLDED.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
with corpus as (select doc_id, {_WORDS} as words from documents),
items as (select item_id::varchar as item_id, {_WORDS} as words, least(len(words), 10) as size from benchmark),
windows as (
    select distinct item_id, size,
        unnest([array_to_string(words[i : i + size - 1], ' ') for i in range(1, len(words) - size + 2)]) as phrase
    from items where size > 0
),
phrases as (
    select doc_id, size, unnest(range(1, len(words) - size + 2)) as start,
        unnest([array_to_string(words[i : i + size - 1], ' ') for i in range(1, len(words) - size + 2)]) as phrase
    from corpus, (select distinct size from windows)
),
hits as (
    select doc_id, count(distinct position) as n_hit, list_sort(list(distinct item_id)) as item_ids
    from (
        select doc_id, item_id, unnest(range(start, start + size)) as position
        from phrases join windows using (size, phrase)
    )
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(hits.n_hit, 0) as n_hit, coalesce(len(item_ids), 0) as n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) as items_sha256, item_ids is not null as contaminated
from corpus left join hits using (doc_id)
"""

SHARED_LINE_REMOVAL = rf"""
with lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as number
    from (select doc_id, string_split(coalesce(text, ''), chr(10)) as parts from documents)
),
keyed as (
    select *, regexp_replace({_FOLDED.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as key
    from lines
),
shared as (
    select key, max(doc_id) as keeper from keyed where length(key) >= 20 group by key
    having count(distinct doc_id) >= 3
)
select doc_id, count(*) as n_lines, count(*) filter (keeper <> doc_id) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by number) filter (coalesce(keeper, doc_id) = doc_id), ''))
        as kept_sha256
from keyed left join shared using (key)
group by doc_id
"""
