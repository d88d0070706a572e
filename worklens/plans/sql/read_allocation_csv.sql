SELECT export_file, CASE WHEN client IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE client END AS client, CASE WHEN project IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project END AS project, CASE WHEN role IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE role END AS role, CASE WHEN name IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name, CASE WHEN task IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE task END AS task, CASE WHEN start_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END AS start_date, CASE WHEN end_date IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END AS end_date, CASE WHEN estimated_hours IN ('', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE estimated_hours END AS estimated_hours FROM allocation_rows
