-- Holiday flag and name of every loadable line.
SELECT batch_id, line_no, date, is_holiday, holiday_name FROM tagged_lines
