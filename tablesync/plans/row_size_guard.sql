-- Spool lines over 8,000,000 UTF-8 bytes.
SELECT file_name, line_no, octet_length(encode(value)) AS bytes FROM spool_lines
WHERE octet_length(encode(value)) > 8000000
