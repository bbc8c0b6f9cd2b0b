-- Notes without control characters (tab, LF and CR kept), CRLF and CR turned into LF.
SELECT step_id,
       regexp_replace(regexp_replace(note, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'), '\r\n?', chr(10), 'g')
         AS note_clean
FROM steps
