"""DuckDB reference queries for :mod:`termtally.queries.corpora`."""

from termtally.queries import sql_parts as sql

PATH_LABELS = f"SELECT path, {sql.PATH_LABELS} FROM corpus_files"

LINE_TERMS = (
    f"SELECT path, label, doc_name, unnest(tokens) AS term FROM {sql.TRAIN_FILES}"
)

WHITESPACE_TERMS = f"SELECT doc_id, label, unnest(tokens) AS term FROM {sql.TEST}"

SHIPPED_FILES = f"""(
    SELECT path, path AS doc_id, count(*) AS n_lines, flatten(list({sql.tokens("line")})) AS tokens
    FROM (SELECT DISTINCT path, byte_offset, line FROM shipped_lines) GROUP BY path
)"""

ASSEMBLE_DOCUMENTS = f"""
    SELECT path, {sql.PATH_LABELS}, n_lines, len(tokens) AS n_terms,
           coalesce(array_to_string(list_sort(tokens), ' '), '') AS terms
    FROM {SHIPPED_FILES}
"""

VALIDATE_CORPUS_TREE = f"""
    WITH checked AS (
        SELECT 'train' AS root, * FROM {sql.files("train")} UNION ALL SELECT 'test', * FROM {sql.files("test")}
    ),
    each_line AS (
        SELECT *, {sql.trimmed("line")} AS core FROM (SELECT root, path, label, unnest(lines) AS line FROM checked)
    )
    SELECT path, issue, count(*) AS n FROM (
        SELECT path, 'hidden' AS issue
        FROM corpus_files WHERE regexp_matches(path, '^(train|test)/') AND {sql.IS_HIDDEN}
        UNION ALL SELECT path, 'blank_line' FROM each_line WHERE core = ''
        UNION ALL SELECT path, 'padded_line' FROM each_line WHERE core != '' AND core != line
        UNION ALL SELECT path, 'multiword_line' FROM each_line WHERE len({sql.tokens("line")}) > 1
        UNION ALL SELECT path, 'empty' FROM checked WHERE len(lines) = 0
        UNION ALL SELECT path, 'space_in_name'
                  FROM checked WHERE regexp_matches(label || doc_name, '[{sql.WHITESPACE}]')
        UNION ALL SELECT path, 'name_clash' FROM checked QUALIFY count(*) OVER (PARTITION BY root, label, doc_name) > 1
        UNION ALL SELECT path, 'untrained_class' FROM checked
                  WHERE label NOT IN (SELECT label FROM each_line WHERE root = 'train' AND core != '')
    ) GROUP BY ALL
"""
