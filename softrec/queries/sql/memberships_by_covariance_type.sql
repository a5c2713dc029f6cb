WITH vectors AS (FROM encode_with_saved_encoder),
chosen AS (SELECT unnest(['full_5', 'tied_5', 'diag_5', 'spherical_5']) AS model_name)
FROM ($posteriors)
