WITH {{lines}}
SELECT file_name, line_no, field_no::INT AS field_no, delivery_no, file_kind, fault
FROM faults JOIN csv_lines USING (file_name, line_no)
