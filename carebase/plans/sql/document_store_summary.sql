-- Each catalogued collection with its number of distinct documents.
SELECT c.collection_name, c.business_reason, c.modelling_choice,
       CASE c.collection_name
         WHEN 'clinical_notes' THEN (SELECT count(DISTINCT note_id) FROM clinical_notes)
         WHEN 'treatment_records' THEN (SELECT count(DISTINCT treatment_id) FROM treatment_records)
         WHEN 'lab_results' THEN (SELECT count(DISTINCT lab_id) FROM lab_results) END AS documents_stored
FROM document_collection_catalog c
