-- Reference result in DuckDB over the input tables registered as views by name.
SELECT source_file, row_no, (CASE WHEN regexp_full_match(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9]{1,2}:[0-9]{1,2}') THEN try(make_timestamp((regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).y::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mo::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).d::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).h::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mi::INT, 0)) WHEN regexp_full_match(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+[0-9]{1,2}:[0-9]{1,2}') THEN try(make_timestamp((regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).y::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mo::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).d::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).h::INT, (regexp_extract(replace(regexp_replace(updated_at, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '　', ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+([0-9]{1,2}):([0-9]{1,2})$', ['y','mo','d','h','mi'])).mi::INT, 0)) END) AS updated_at_jst FROM generation_text
