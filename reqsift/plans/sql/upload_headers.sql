-- uses: upload_cells
SELECT
    file_id,
    ['label'] || list_transform(cells[2:], lambda name: regexp_replace(
        name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )) AS names
FROM upload_cells
WHERE record_no = 0
