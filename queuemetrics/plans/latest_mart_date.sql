-- Newest day anywhere in the interval mart.
SELECT MAX(row_date) AS skilldatalastupdatedate FROM queue_interval
