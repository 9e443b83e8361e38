SELECT
    repeat('0', 18 - length(trim(matnr, ' '))) || trim(matnr, ' ') AS product_id, matnr AS material_code_raw,
    maktx AS product_description, zzbrand AS brand, zzcategory AS category, matkl AS material_group,
    meins AS base_unit_of_measure, zzabv AS alcohol_by_volume, zzpackml AS package_size_ml, zzpacktype AS package_type,
    zzunitscase AS units_per_case, zzlistprice AS list_price, zzlaunchdate AS launch_date
FROM mara_material
