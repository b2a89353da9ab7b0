-- The amenity lexicon numbered AM1000 upwards by keyword.
WITH lex(amenity_name, amenity_category) AS (VALUES
    ('nội thất','Interior'),('nhà bếp','Interior'),('tủ','Interior'),
    ('ban công','Exterior'),('cửa sổ','Exterior'),('có sân','Exterior'),
    ('wifi','Facilities'),('thang máy','Facilities'),('máy lạnh','Facilities'),
    ('mặt tiền','Location'),('hẻm','Location'),('gần','Location'),
    ('thương lượng','Pricing'),('ưu tiên','Pricing'),('hợp đồng','Pricing'))
SELECT 'AM' || CAST(999 + row_number() OVER (ORDER BY amenity_name) AS VARCHAR) AS amenity_id,
       amenity_name, amenity_category
FROM lex
