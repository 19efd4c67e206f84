-- uses: checked
SELECT run_id, record_pos, value_pos, measurement_id, is_valid, reject_reasons FROM checked
