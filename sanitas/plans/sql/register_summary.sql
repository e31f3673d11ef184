-- Non-date columns of the four loaded tables, which equal the extracts.
SELECT 'person' AS table_name, 'person_id' AS column_name, count(person_id) AS count, CAST(min(person_id) AS VARCHAR) AS min, CAST(max(person_id) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'first_name' AS column_name, count(first_name) AS count, CAST(min(first_name) AS VARCHAR) AS min, CAST(max(first_name) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'last_name' AS column_name, count(last_name) AS count, CAST(min(last_name) AS VARCHAR) AS min, CAST(max(last_name) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'gender' AS column_name, count(gender) AS count, CAST(min(gender) AS VARCHAR) AS min, CAST(max(gender) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'postcode' AS column_name, count(postcode) AS count, CAST(min(postcode) AS VARCHAR) AS min, CAST(max(postcode) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'phone' AS column_name, count(phone) AS count, CAST(min(phone) AS VARCHAR) AS min, CAST(max(phone) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'person' AS table_name, 'email' AS column_name, count(email) AS count, CAST(min(email) AS VARCHAR) AS min, CAST(max(email) AS VARCHAR) AS max FROM air_person
UNION ALL SELECT 'vaccine' AS table_name, 'vaccine_id' AS column_name, count(vaccine_id) AS count, CAST(min(vaccine_id) AS VARCHAR) AS min, CAST(max(vaccine_id) AS VARCHAR) AS max FROM air_vaccine
UNION ALL SELECT 'vaccine' AS table_name, 'vaccine_name' AS column_name, count(vaccine_name) AS count, CAST(min(vaccine_name) AS VARCHAR) AS min, CAST(max(vaccine_name) AS VARCHAR) AS max FROM air_vaccine
UNION ALL SELECT 'vaccine' AS table_name, 'manufacturer' AS column_name, count(manufacturer) AS count, CAST(min(manufacturer) AS VARCHAR) AS min, CAST(max(manufacturer) AS VARCHAR) AS max FROM air_vaccine
UNION ALL SELECT 'episode' AS table_name, 'vaccination_id' AS column_name, count(vaccination_id) AS count, CAST(min(vaccination_id) AS VARCHAR) AS min, CAST(max(vaccination_id) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'episode' AS table_name, 'person_id' AS column_name, count(person_id) AS count, CAST(min(person_id) AS VARCHAR) AS min, CAST(max(person_id) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'episode' AS table_name, 'vaccine_id' AS column_name, count(vaccine_id) AS count, CAST(min(vaccine_id) AS VARCHAR) AS min, CAST(max(vaccine_id) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'episode' AS table_name, 'site' AS column_name, count(site) AS count, CAST(min(site) AS VARCHAR) AS min, CAST(max(site) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'episode' AS table_name, 'provider' AS column_name, count(provider) AS count, CAST(min(provider) AS VARCHAR) AS min, CAST(max(provider) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'episode' AS table_name, 'lot_number' AS column_name, count(lot_number) AS count, CAST(min(lot_number) AS VARCHAR) AS min, CAST(max(lot_number) AS VARCHAR) AS max FROM air_episode
UNION ALL SELECT 'status' AS table_name, 'status_id' AS column_name, count(status_id) AS count, CAST(min(status_id) AS VARCHAR) AS min, CAST(max(status_id) AS VARCHAR) AS max FROM air_status
UNION ALL SELECT 'status' AS table_name, 'vaccination_id' AS column_name, count(vaccination_id) AS count, CAST(min(vaccination_id) AS VARCHAR) AS min, CAST(max(vaccination_id) AS VARCHAR) AS max FROM air_status
UNION ALL SELECT 'status' AS table_name, 'vaccine_status' AS column_name, count(vaccine_status) AS count, CAST(min(vaccine_status) AS VARCHAR) AS min, CAST(max(vaccine_status) AS VARCHAR) AS max FROM air_status
