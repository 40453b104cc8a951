-- Catalog rows that pass, with the canonical modelling choice.
WITH r AS (SELECT DISTINCT * FROM document_collection_catalog),
a AS (SELECT r.*, CASE
        WHEN collection_name IS NULL OR business_reason IS NULL OR example_document IS NULL OR modelling_choice IS NULL THEN 'required'
        WHEN length(collection_name) > 50 OR length(business_reason) > 255 THEN 'length'
        WHEN lower(trim(modelling_choice)) NOT IN ('embedded json document', 'referenced relational link') THEN 'enum'
        WHEN NOT json_valid(example_document) THEN 'not_object'
        WHEN json_type(CASE WHEN json_valid(example_document) THEN example_document END) <> 'OBJECT' THEN 'not_object'
        WHEN collection_name IN (SELECT collection_name FROM r GROUP BY 1 HAVING count(*) > 1) THEN 'duplicate_key' END AS rule
      FROM r)
SELECT collection_name, business_reason, example_document,
       CASE lower(trim(modelling_choice)) WHEN 'embedded json document' THEN 'Embedded JSON document'
            ELSE 'Referenced relational link' END AS modelling_choice
FROM a WHERE rule IS NULL
