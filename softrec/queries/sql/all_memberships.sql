WITH vectors AS (FROM encode_with_saved_encoder), chosen AS (SELECT model_name FROM saved_models)
FROM ($posteriors)
