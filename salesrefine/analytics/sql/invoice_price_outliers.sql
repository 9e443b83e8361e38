SELECT *, if(unit_value > median_unit_value, 'HIGH', 'LOW') AS direction
FROM invoice_unit_values JOIN (
    SELECT material_id, list(unit_value ORDER BY unit_value)[(count(*) + 1) // 2] AS median_unit_value
    FROM invoice_unit_values
    GROUP BY material_id
) USING (material_id)
WHERE unit_value > 10 * median_unit_value OR 10 * unit_value < median_unit_value
