-- Radiomics rows of the imaging families (every family but clinical).
SELECT image_id, modality, version, family, feature, value FROM radiomics WHERE family <> 'clinical'
