-- The holidays of 2022 to 2028 with their windows.
SELECT holiday, ds, ds - days_before AS window_start, ds + days_after AS window_end
FROM (
    SELECT 'tet_lunar_new_year' AS holiday, 7 AS days_before, 7 AS days_after, unnest(
        ['2022-01-29', '2023-01-20', '2024-02-08', '2025-01-25', '2026-02-15', '2027-02-04',
        '2028-01-24']::DATE[]) AS ds
    UNION ALL
    SELECT 'mid_autumn', 3, 1, unnest(
        ['2022-09-10', '2023-09-29', '2024-09-17', '2025-10-06', '2026-09-25', '2027-09-15',
        '2028-10-03']::DATE[])
    UNION ALL
    SELECT 'black_friday', 1, 2, day::DATE
    FROM range(DATE '2022-01-01', DATE '2029-01-01', INTERVAL 1 DAY) calendar(day)
    WHERE month(day) = 11 AND dayofmonth(day) >= 24 AND isodow(day) = 5
    UNION ALL
    SELECT name, 1, 1, unnest([(year || '-' || month_day)::DATE FOR year IN range(2022, 2029)])
    FROM (VALUES ('tet_duong_lich', '01-01'), ('8_3__phu_nu', '03-08'), ('giai_phong_mien_nam', '04-30'),
        ('quoc_te_lao_đong', '05-01'), ('quoc_khanh', '09-02'), ('20_10__phu_nu_vn', '10-20'),
        ('sale_11_11', '11-11'), ('nha_giao_vn', '11-20'), ('sale_12_12', '12-12'), ('giang_sinh', '12-25')
    ) yearly(name, month_day)
)
