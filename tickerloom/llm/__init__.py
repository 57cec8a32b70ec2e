"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard and format.

All operators follow these conventions:

- The id and text column names are configurable, and null text is treated as empty.
- Ids are not primary keys. They may be null or duplicated, and each input row is a separate record.
- Columns added by an operator replace any input columns of the same name.
  All other columns pass through unchanged, regardless of their names.
- Empty input produces empty output with the usual schema.
"""
