SELECT *,
       IF(('0x' || md5(concat_ws('|', fips, year, month, 42))[:8])::BIGINT % 10000 < 2000,
          'val', 'train') AS side
FROM ${imputed_features}
