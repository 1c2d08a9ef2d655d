-- The first ten packages in ascending package_id order, every column unchanged, numbered from 1.
SELECT *, row_number() OVER (ORDER BY package_id)::INTEGER AS row_rank
FROM tender_packages
QUALIFY row_rank <= 10
