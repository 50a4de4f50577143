"""Required columns for each type of input table or stream. Extra columns are ignored."""

FILES = "path string, content binary"
SHIPPED_LINES = "path string, byte_offset bigint, line string"
TEXT_LINES = "file_name string, line string"
RUN_LINES = "run_name string, file_name string, line string"
LABELLED_TEXTS = (
    "doc_id bigint, label string, text string, source string, written_at timestamp"
)
PROSE = "doc_id bigint, text string, lang string"
CHANGES = "change_id bigint, doc_id bigint, deleted boolean, label string, text string, changed_at timestamp"
FEED = "doc_id bigint, text string, written_at timestamp, received_at timestamp"
REVIEWS = "review_id bigint, doc_id bigint, label string, reviewed_at timestamp"
