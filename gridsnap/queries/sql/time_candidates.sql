-- The usual time formats: the shape of each one's date, and how to turn it into ISO and back.
FROM (VALUES
    (0, 'yyyy-MM-dd HH:mm:ss', '^(....)-(..)-(..)', '\1-\2-\3', '\1-\2-\3'),
    (1, 'dd/MM/yyyy HH:mm:ss', '^(..)/(..)/(....)', '\3-\2-\1', '\3/\2/\1'),
    (2, 'MM/dd/yyyy HH:mm:ss', '^(..)/(..)/(....)', '\3-\1-\2', '\2/\3/\1')
) AS candidates(number, pattern, shape, as_iso, from_iso)
