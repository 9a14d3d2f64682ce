-- Staged and cleaned views of the nine raw sources, as common table expressions
-- shared by the reference queries (DuckDB dialect).
staged_customers AS (
  SELECT
    CASE WHEN CAST("customer_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("customer_id" AS VARCHAR) END AS "customer_id",
    CASE WHEN CAST("first_name" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("first_name" AS VARCHAR) END AS "first_name",
    CASE WHEN CAST("last_name" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("last_name" AS VARCHAR) END AS "last_name",
    CASE WHEN CAST("email" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("email" AS VARCHAR) END AS "email",
    CASE WHEN CAST("billing_tier" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("billing_tier" AS VARCHAR) END AS "billing_tier",
    CASE WHEN CAST("signup_date" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("signup_date" AS VARCHAR) END AS "signup_date",
    CASE WHEN CAST("account_status" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("account_status" AS VARCHAR) END AS "account_status"
  FROM customers
),
clean_customers AS (
  SELECT
    "customer_id" AS "customer_id",
    upper(left(regexp_replace("first_name", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), 1)) || lower(substr(regexp_replace("first_name", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), 2)) AS "first_name",
    upper(left(regexp_replace("last_name", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), 1)) || lower(substr(regexp_replace("last_name", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), 2)) AS "last_name",
    lower(regexp_replace("email", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS "email",
    "billing_tier" AS "billing_tier",
    CASE WHEN "signup_date" IS NULL THEN NULL WHEN coalesce(try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) IS NOT NULL THEN coalesce(try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("signup_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) ELSE error('cannot read customers.signup_date: ' || "signup_date") END AS "signup_date",
    "account_status" AS "account_status"
  FROM staged_customers
),
staged_home_properties AS (
  SELECT
    CASE WHEN CAST("property_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("property_id" AS VARCHAR) END AS "property_id",
    CASE WHEN CAST("customer_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("customer_id" AS VARCHAR) END AS "customer_id",
    CASE WHEN CAST("property_name" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("property_name" AS VARCHAR) END AS "property_name",
    CASE WHEN CAST("property_type" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("property_type" AS VARCHAR) END AS "property_type",
    CASE WHEN CAST("street_address" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("street_address" AS VARCHAR) END AS "street_address",
    CASE WHEN CAST("city" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("city" AS VARCHAR) END AS "city",
    CASE WHEN CAST("postal_code" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("postal_code" AS VARCHAR) END AS "postal_code"
  FROM home_properties
),
clean_home_properties AS (
  SELECT
    "property_id" AS "property_id",
    "customer_id" AS "customer_id",
    regexp_replace("property_name", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS "property_name",
    "property_type" AS "property_type",
    "street_address" AS "street_address",
    "city" AS "city",
    upper(regexp_replace("postal_code", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS "postal_code"
  FROM staged_home_properties
),
staged_rooms AS (
  SELECT
    CASE WHEN CAST("room_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("room_id" AS VARCHAR) END AS "room_id",
    CASE WHEN CAST("property_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("property_id" AS VARCHAR) END AS "property_id",
    CASE WHEN CAST("room_name" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("room_name" AS VARCHAR) END AS "room_name",
    CASE WHEN CAST("floor_number" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("floor_number" AS VARCHAR) END AS "floor_number",
    CASE WHEN CAST("square_footage" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("square_footage" AS VARCHAR) END AS "square_footage",
    CASE WHEN CAST("hvac_zone_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("hvac_zone_id" AS VARCHAR) END AS "hvac_zone_id"
  FROM rooms
),
clean_rooms AS (
  SELECT
    "room_id" AS "room_id",
    "property_id" AS "property_id",
    "room_name" AS "room_name",
    CASE WHEN regexp_full_match(regexp_replace("floor_number", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace("floor_number", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace("floor_number", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) ELSE error('cannot read rooms.floor_number: ' || coalesce("floor_number", 'NULL')) END AS "floor_number",
    CASE WHEN regexp_full_match(regexp_replace("square_footage", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+') AND TRY_CAST(regexp_replace("square_footage", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) IS NOT NULL THEN TRY_CAST(regexp_replace("square_footage", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) ELSE error('cannot read rooms.square_footage: ' || coalesce("square_footage", 'NULL')) END AS "square_footage",
    "hvac_zone_id" AS "hvac_zone_id"
  FROM staged_rooms
),
staged_devices AS (
  SELECT
    CASE WHEN CAST("device_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("device_id" AS VARCHAR) END AS "device_id",
    CASE WHEN CAST("room_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("room_id" AS VARCHAR) END AS "room_id",
    CASE WHEN CAST("firmware_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("firmware_id" AS VARCHAR) END AS "firmware_id",
    CASE WHEN CAST("device_model" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("device_model" AS VARCHAR) END AS "device_model",
    CASE WHEN CAST("mac_address" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("mac_address" AS VARCHAR) END AS "mac_address",
    CASE WHEN CAST("serial_number" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("serial_number" AS VARCHAR) END AS "serial_number",
    CASE WHEN CAST("hardware_status" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("hardware_status" AS VARCHAR) END AS "hardware_status"
  FROM devices
),
clean_devices AS (
  SELECT
    "device_id" AS "device_id",
    "room_id" AS "room_id",
    "firmware_id" AS "firmware_id",
    "device_model" AS "device_model",
    upper(regexp_replace("mac_address", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS "mac_address",
    upper(regexp_replace("serial_number", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS "serial_number",
    "hardware_status" AS "hardware_status"
  FROM staged_devices
),
staged_firmware_releases AS (
  SELECT
    CASE WHEN CAST("firmware_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("firmware_id" AS VARCHAR) END AS "firmware_id",
    CASE WHEN CAST("version_string" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("version_string" AS VARCHAR) END AS "version_string",
    CASE WHEN CAST("release_date" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("release_date" AS VARCHAR) END AS "release_date",
    CASE WHEN CAST("min_hardware_req" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("min_hardware_req" AS VARCHAR) END AS "min_hardware_req",
    CASE WHEN CAST("is_critical_patch" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("is_critical_patch" AS VARCHAR) END AS "is_critical_patch"
  FROM firmware_releases
),
clean_firmware_releases AS (
  SELECT
    "firmware_id" AS "firmware_id",
    "version_string" AS "version_string",
    CAST(CASE WHEN "release_date" IS NULL THEN NULL WHEN coalesce(try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) IS NOT NULL THEN coalesce(try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("release_date", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) ELSE error('cannot read firmware_releases.release_date: ' || "release_date") END AS DATE) AS "release_date",
    "min_hardware_req" AS "min_hardware_req",
    CASE WHEN lower("is_critical_patch") = 'true' THEN true WHEN lower("is_critical_patch") = 'false' THEN false END AS "is_critical_patch"
  FROM staged_firmware_releases
),
staged_utility_tariffs AS (
  SELECT
    CASE WHEN CAST("tariff_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("tariff_id" AS VARCHAR) END AS "tariff_id",
    CASE WHEN CAST("postal_code" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("postal_code" AS VARCHAR) END AS "postal_code",
    CASE WHEN CAST("rate_per_kwh" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("rate_per_kwh" AS VARCHAR) END AS "rate_per_kwh",
    CASE WHEN CAST("is_peak_pricing" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("is_peak_pricing" AS VARCHAR) END AS "is_peak_pricing",
    CASE WHEN CAST("effective_from" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("effective_from" AS VARCHAR) END AS "effective_from"
  FROM utility_tariffs
),
clean_utility_tariffs AS (
  SELECT
    "tariff_id" AS "tariff_id",
    upper(regexp_replace("postal_code", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS "postal_code",
    CASE WHEN regexp_full_match(regexp_replace("rate_per_kwh", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') THEN TRY_CAST(regexp_replace("rate_per_kwh", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS "rate_per_kwh",
    CASE WHEN lower("is_peak_pricing") = 'true' THEN true WHEN lower("is_peak_pricing") = 'false' THEN false END AS "is_peak_pricing",
    CASE WHEN "effective_from" IS NULL THEN NULL WHEN try_strptime(regexp_replace("effective_from", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN try_strptime(regexp_replace("effective_from", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') ELSE error('cannot read utility_tariffs.effective_from: ' || "effective_from") END AS "effective_from"
  FROM staged_utility_tariffs
),
staged_invoices AS (
  SELECT
    CASE WHEN CAST("invoice_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("invoice_id" AS VARCHAR) END AS "invoice_id",
    CASE WHEN CAST("customer_id" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("customer_id" AS VARCHAR) END AS "customer_id",
    CASE WHEN CAST("billing_period_start" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("billing_period_start" AS VARCHAR) END AS "billing_period_start",
    CASE WHEN CAST("billing_period_end" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("billing_period_end" AS VARCHAR) END AS "billing_period_end",
    CASE WHEN CAST("amount_due" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("amount_due" AS VARCHAR) END AS "amount_due",
    CASE WHEN CAST("payment_status" AS VARCHAR) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST("payment_status" AS VARCHAR) END AS "payment_status"
  FROM invoices
),
clean_invoices AS (
  SELECT
    "invoice_id" AS "invoice_id",
    "customer_id" AS "customer_id",
    CAST(CASE WHEN "billing_period_start" IS NULL THEN NULL WHEN coalesce(try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) IS NOT NULL THEN coalesce(try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("billing_period_start", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) ELSE error('cannot read invoices.billing_period_start: ' || "billing_period_start") END AS DATE) AS "billing_period_start",
    CAST(CASE WHEN "billing_period_end" IS NULL THEN NULL WHEN coalesce(try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) IS NOT NULL THEN coalesce(try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%dT%H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y %H:%M'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M:%S'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y %H:%M'), try_strptime(regexp_replace("billing_period_end", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '%m/%d/%Y')) ELSE error('cannot read invoices.billing_period_end: ' || "billing_period_end") END AS DATE) AS "billing_period_end",
    CASE WHEN regexp_full_match(regexp_replace("amount_due", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') THEN TRY_CAST(regexp_replace("amount_due", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS "amount_due",
    "payment_status" AS "payment_status"
  FROM staged_invoices
),
staged_telemetry_readings AS (
  SELECT
    CAST("reading_id" AS VARCHAR) AS "reading_id",
    CAST("device_id" AS VARCHAR) AS "device_id",
    CAST("timestamp" AS VARCHAR) AS "timestamp",
    CAST("metric_type" AS VARCHAR) AS "metric_type",
    CAST("metric_value" AS VARCHAR) AS "metric_value",
    CAST("unit_of_measure" AS VARCHAR) AS "unit_of_measure"
  FROM telemetry_readings
),
clean_telemetry_readings AS (
  SELECT
    "reading_id" AS "reading_id",
    "device_id" AS "device_id",
    CASE WHEN "timestamp" IS NULL THEN NULL WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) ELSE error('cannot read telemetry_readings.timestamp: ' || "timestamp") END AS "timestamp",
    regexp_replace("metric_type", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS "metric_type",
    CASE WHEN regexp_full_match(regexp_replace("metric_value", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g'), '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)') THEN TRY_CAST(regexp_replace("metric_value", '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS "metric_value",
    "unit_of_measure" AS "unit_of_measure"
  FROM staged_telemetry_readings
),
staged_device_alert_logs AS (
  SELECT
    CAST("alert_id" AS VARCHAR) AS "alert_id",
    CAST("device_id" AS VARCHAR) AS "device_id",
    CAST("timestamp" AS VARCHAR) AS "timestamp",
    CAST("error_code" AS VARCHAR) AS "error_code",
    CAST("security_level" AS VARCHAR) AS "security_level",
    CAST("resolved_at" AS VARCHAR) AS "resolved_at"
  FROM device_alert_logs
),
clean_device_alert_logs AS (
  SELECT
    "alert_id" AS "alert_id",
    "device_id" AS "device_id",
    CASE WHEN "timestamp" IS NULL THEN NULL WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NOT NULL THEN timezone('UTC', TRY_CAST("timestamp" AS TIMESTAMPTZ)) ELSE error('cannot read device_alert_logs.timestamp: ' || "timestamp") END AS "timestamp",
    "error_code" AS "error_code",
    "security_level" AS "security_level",
    CASE WHEN (CASE WHEN "resolved_at" IN ('None', '') THEN NULL ELSE "resolved_at" END) IS NULL THEN NULL WHEN regexp_full_match((CASE WHEN "resolved_at" IN ('None', '') THEN NULL ELSE "resolved_at" END), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST((CASE WHEN "resolved_at" IN ('None', '') THEN NULL ELSE "resolved_at" END) AS TIMESTAMPTZ) IS NOT NULL THEN timezone('UTC', TRY_CAST((CASE WHEN "resolved_at" IN ('None', '') THEN NULL ELSE "resolved_at" END) AS TIMESTAMPTZ)) ELSE error('cannot read device_alert_logs.resolved_at: ' || (CASE WHEN "resolved_at" IN ('None', '') THEN NULL ELSE "resolved_at" END)) END AS "resolved_at"
  FROM staged_device_alert_logs
)
