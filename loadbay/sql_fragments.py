"""Shared SQL fragments for the ``*_SQL`` constants defined alongside the queries.

Those constants are reference implementations in DuckDB SQL, run against views named after the datasets.
They favor readability over performance, and the tests compare the Spark jobs' results with theirs.
"""

IS_VALID_SCORE = r"regexp_full_match(score, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')"
SCORE = f"CASE WHEN {IS_VALID_SCORE} THEN regexp_replace(score, '[[:space:]]', '', 'g')::DOUBLE END"
USER = "CASE WHEN owneruserid NOT IN ('', 'NA') THEN owneruserid END"
YEAR_PREFIX = "string_split(creationdate, '-')[1]"
YEAR = rf"CASE WHEN regexp_full_match({YEAR_PREFIX}, '\d\d\d\d') THEN {YEAR_PREFIX} END"
POSTED_AT = r"""
    CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
         THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%SZ') END"""

POSTS = """(
    SELECT 'answers' AS source, * FROM answers
    UNION ALL BY NAME SELECT 'questions' AS source, * FROM questions)"""
TYPED_POSTS = f"""(
    SELECT source, id, parentid, landed_at,
           {USER} AS userid, {YEAR} AS year, {SCORE} AS score, {POSTED_AT} AS posted_at
    FROM {POSTS})"""
IS_LATEST = "row_number() OVER (PARTITION BY source, id ORDER BY landed_at DESC) = 1"
CURRENT_POSTS = f"(SELECT * FROM {TYPED_POSTS} QUALIFY {IS_LATEST})"
CURRENT_ANSWERS = f"(SELECT * FROM {CURRENT_POSTS} WHERE source = 'answers')"
CURRENT_QUESTIONS = f"(SELECT * FROM {CURRENT_POSTS} WHERE source = 'questions')"
TAGS = """(
    SELECT DISTINCT questionid, lower(trim(tag, ' ')) AS tag FROM question_tags WHERE trim(tag, ' ') <> '')"""

LINE = r"regexp_replace(line_text, '\r$', '')"
UNQUOTED_FIELDS = f"""string_split(replace({LINE}, '"', ''), ',')"""
NAME_LINES_AFTER_HEADER = (
    "(FROM name_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"
)

LOCAL_DATE = (
    "strftime(timezone('America/Santiago', timezone('UTC', published_at)), '%Y%m%d')"
)
SELECTED_OBJECTS = """(
    SELECT string_split(object_name, '/')[2] AS file_name, object_name, file_bytes
    FROM bucket_objects
    WHERE starts_with(object_name, 'data') AND contains(file_name, '.csv')
    QUALIFY object_name = max(object_name) OVER (PARTITION BY file_name))"""


def select_fields_by_position(names: tuple[str, ...]) -> str:
    """Build a SELECT list that aliases the elements of the `fields` list column to `names` by position."""
    return ", ".join(
        f'fields[{position}] AS "{name}"' for position, name in enumerate(names, 1)
    )


def json_object(names: tuple[str, ...]) -> str:
    """Build a SQL expression that serializes `fields` to a JSON object keyed by `names`, omitting missing fields."""
    pairs = ", ".join(
        f"'{name}', fields[{position}]" for position, name in enumerate(names, 1)
    )
    return f"json_merge_patch('{{}}', json_object({pairs}))::VARCHAR"


def score_report(posts: str = POSTS) -> str:
    """Build a subquery for the average scores in `posts` by user and year, with the row count for each average."""
    return f"""(
    WITH means AS (
        SELECT source, owneruserid AS userid, {YEAR_PREFIX} AS year, avg({SCORE}) AS mean, count(*) AS n
        FROM {posts} WHERE {IS_VALID_SCORE} GROUP BY ALL)
    SELECT userid, year, a.mean AS scoring_avg_preguntas, q.mean AS scoring_avg_respuestas,
           coalesce(a.n, 0) AS n_answers, coalesce(q.n, 0) AS n_questions
    FROM (FROM means WHERE source = 'answers') a
    FULL JOIN (FROM means WHERE source = 'questions') q USING (userid, year))"""


# Whether the string `content` is a valid value of the declared `type`; null for STRING.
FITS_TYPE = r"""
    CASE type
        WHEN 'INTEGER' THEN regexp_full_match(content, '[+-]?\d+') AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN 'FLOAT' THEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'NUMERIC' THEN regexp_full_match(content, '[+-]?(0*\d{1,29}(\.\d{0,9}0*)?|\.\d{1,9}0*)')
        WHEN 'BOOLEAN' THEN lower(content) IN ('true', 'false')
        WHEN 'DATE' THEN regexp_full_match(content, '\d{4}-\d\d-\d\d') AND try_cast(content AS DATE) IS NOT NULL
        WHEN 'TIMESTAMP' THEN regexp_full_match(content, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                              AND try_strptime(content, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    END"""

# One row per field of each data record in csv_uploads, joined with the field's definition in the manifest.
UPLOADED_FIELDS = rf"""(
    WITH files AS (
        SELECT file_path, table_name,
               from_json(fields_json, '[{{"name": "VARCHAR", "type": "VARCHAR", "mode": "VARCHAR"}}]') AS declared,
               regexp_extract_all(csv_text, '("[^"]*("|$)|[^"\r\n])+') AS records
        FROM csv_uploads JOIN load_manifest USING (table_name)),
    records AS (
        SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
        FROM files),
    split AS (
        SELECT *, regexp_extract_all(record || ',', '(("[^"]*"|[^",])*),', 1) AS fields
        FROM records WHERE record_no > 0),
    numbered AS (SELECT *, generate_subscripts(declared, 1) AS field_no FROM split)
    SELECT file_path, table_name, record_no, field_no, declared[field_no].name AS field_name,
           declared[field_no].type AS type,
           CASE WHEN starts_with(fields[field_no], '"') THEN replace(fields[field_no][2:-2], '""', '"')
                ELSE nullif(fields[field_no], '') END AS content,
           CASE WHEN len(regexp_extract_all(record, '"')) % 2 = 1 THEN 'open_quote'
                WHEN len(fields) < len(declared) THEN 'too_few_fields'
                WHEN len(fields) > len(declared) THEN 'too_many_fields' END AS record_fault,
           CASE WHEN content IS NULL THEN if(declared[field_no].mode = 'REQUIRED', 'missing_required', NULL)
                WHEN NOT {FITS_TYPE} THEN 'bad_value' END AS field_fault
    FROM numbered)"""
UPLOADED_RECORDS = f"""(
    SELECT file_path, record_no,
           coalesce(record_fault, arg_min(field_fault, field_no)) AS reason,
           arg_min(field_name, field_no) FILTER (field_fault IS NOT NULL AND record_fault IS NULL) AS field_name
    FROM {UPLOADED_FIELDS} GROUP BY file_path, record_no, record_fault)"""
